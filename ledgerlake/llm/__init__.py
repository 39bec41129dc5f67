"""Preparing text corpora for language-model training: filtering, de-duplication, scanning, packing, archiving."""
