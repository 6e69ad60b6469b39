"""What every job needs from the cluster: a session, shared storage and size-aware execution.

Nothing here knows about orders, and nothing here imports the packages that do.
"""
