"""Stateless decoding of head frames, block responses and topic messages, batch or streaming."""
