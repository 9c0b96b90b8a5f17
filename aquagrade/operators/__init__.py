"""DataFrame operators for cleaning, encoding, sampling, evaluating and exploring samples."""
