"""The Structured Streaming layer.

Every ``start_*`` function returns a running query that resumes from its own checkpoint in the warehouse. ``every`` is
the trigger interval, such as ``"10 seconds"``; if omitted, the query processes all available data and then stops.
Results do not depend on micro-batch boundaries or restarts.
"""
