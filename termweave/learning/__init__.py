"""Models that suggest domains, mappings, edge types and links to vocabulary curators."""
