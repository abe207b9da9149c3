"""DataFrame-to-DataFrame operators of the ad analytics jobs."""
