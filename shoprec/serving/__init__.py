"""Recommendation serving: decoding stored lists, caching and the fallback chain."""
