"""Preparation of text corpora for training language models: quality rules,
chat formatting, language identification, de-duplication, decontamination,
language-model scoring, sequence packing and archive audits."""
