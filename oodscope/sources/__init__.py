"""Readers and writers: tables, manifests, images and stored results."""
