"""DataFrame -> DataFrame operators: cleaning, reports, profiles, sampling, SQL."""
