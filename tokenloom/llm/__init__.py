"""Training corpus curation: deduplication, decontamination, filtering, redaction, packing and archiving."""
