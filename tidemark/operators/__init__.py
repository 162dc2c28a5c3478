"""DataFrame-to-DataFrame steps: typing, deduplication, filling, prices, ordering, checks and audits."""
