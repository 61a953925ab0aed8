"""DataFrame -> DataFrame operators over the catalogue, the samples and predictions."""
