"""Writers for exports and incrementally updated tables."""
