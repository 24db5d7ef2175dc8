"""Table schemas and readers/writers for operational and warehouse tables."""
