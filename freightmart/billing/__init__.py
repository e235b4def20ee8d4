"""Shipment pricing and billing audits."""
