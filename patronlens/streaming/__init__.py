"""Tables maintained incrementally by Structured Streaming.

Data can arrive days late and correct earlier loads, so no stream uses a watermark. The final result
is independent of batch boundaries, arrival order and restarts.
"""
