"""Audits of keys, merges and feed volume."""
