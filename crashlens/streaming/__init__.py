"""The feed as a restartable stream of landed files (see feed_stream)."""
