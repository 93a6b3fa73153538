"""Result tables updated incrementally, through Structured Streaming or manual batch calls."""
