"""DataFrame-to-DataFrame operators of the crop-economics model."""
