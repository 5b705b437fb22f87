"""Readers for the retail inputs."""
