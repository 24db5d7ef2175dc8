"""Reusable column expressions: calendar maths and the review wire format."""
