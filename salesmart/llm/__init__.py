"""Operators that prepare text for language-model training: filtering, matching, privacy, packing, storage."""
