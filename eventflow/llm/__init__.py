"""Preparing text corpora for language-model training: filtering,
deduplication, archives, redaction, sharding, mixing, packing, search,
manifests and encoding.

Each module holds one operator as DataFrame -> DataFrame functions;
`queries` applies them to whole tables of a data folder."""
