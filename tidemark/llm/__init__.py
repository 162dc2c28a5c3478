"""Operators that prepare text for language-model training: quality rules and a quality
classifier, language identification, near-duplicate groups, benchmark decontamination,
language-model scores, licence detection, source mixing, web archives and chat examples."""
