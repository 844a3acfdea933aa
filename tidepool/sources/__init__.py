"""Sources: fixed-schema tables, topic logs and landing directories."""
