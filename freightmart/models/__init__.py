"""Models fitted to shipment history."""
