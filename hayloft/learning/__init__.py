"""Models trained on historical shop data: cancellations, demand, recommendations and segments."""
