"""Jobs that write clicks and words to archives, topics and external stores."""
