"""Prediction, segmentation and recommendation models."""
