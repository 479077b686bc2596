"""A trigram language model stored in Elias-Fano tries. See `model` for the Spark operators."""
