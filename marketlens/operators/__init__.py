"""DataFrame-to-DataFrame models: staging, roll-ups, marts, checks and reports."""
