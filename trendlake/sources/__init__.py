"""Landed payload decoders, dated snapshots and sinks."""
