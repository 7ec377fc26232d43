"""Market analyses and hypothesis tests over a directory of typed, uncleaned exports."""
