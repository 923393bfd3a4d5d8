"""Analyses of video growth, rankings and reach, based on the snapshot history."""
