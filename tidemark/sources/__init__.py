"""Readers with fixed schemas, landed-response decoders and table sinks."""
