"""Jobs that decode and encode raw messages and report on topic contents."""
