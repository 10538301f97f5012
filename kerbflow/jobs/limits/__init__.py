"""Weight limit jobs: daily vehicle capacity, the daily business limit and plant capacity."""
