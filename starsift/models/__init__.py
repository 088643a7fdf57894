"""Trainable models: sentiment classifiers, latent factor models for ratings, and complaint topic models."""
