"""Operators that prepare text for language-model training: fingerprints, language identification,
deduplication, scoring, personal data, URL filtering, token counts, decontamination and packing."""
