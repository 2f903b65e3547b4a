"""Pipelines that transform raw vendor deliveries into curated trips."""
