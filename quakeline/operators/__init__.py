"""DataFrame-to-DataFrame operators over feed, raw, operational and mart rows."""
