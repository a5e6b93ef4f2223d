"""The jobs: each reads topic dumps and returns or stores its table."""
