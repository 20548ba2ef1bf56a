"""Decoders that turn landed feed responses into typed rows and rejects."""
