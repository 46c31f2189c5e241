"""Readers for landed tables, report envelopes, plain CSV landings and the
reporting API."""
