"""Batch jobs that move data between lake layers and maintain the lake's tables."""
