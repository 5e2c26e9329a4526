"""Models trained on lake data: similarity, clustering, forecasting, faults and log patterns."""
