"""Distributed training of the delivery-time network and two risk classifiers."""
