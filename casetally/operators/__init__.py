"""Reusable DataFrame operators: checked broadcasts, latest-export merges,
counts and shares, top-N with ties, rates and zero-filled pivots."""
