"""Models that extend the analysts' manually curated links, labels and lists, each evaluated on held-out companies."""
