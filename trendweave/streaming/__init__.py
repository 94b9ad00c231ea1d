"""Streams of ticket exports: the current row of every ticket, and monthly counts kept up to date."""
