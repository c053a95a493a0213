"""Models trained on the event log. Predictions use only data from before their cutoff date."""
