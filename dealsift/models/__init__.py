"""Scoring, distributed training and persistence for multi-label text models."""
