"""The shop's load pipeline, from source responses through staging to dimension and fact tables."""
