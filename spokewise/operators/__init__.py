"""DataFrame → DataFrame operators of the raw, validated and curated layers."""
