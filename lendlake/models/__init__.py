"""Distributed models for default risk, behavioural segmentation and profile anomaly detection."""
