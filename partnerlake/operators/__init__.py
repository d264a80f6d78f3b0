"""DataFrame -> DataFrame operators over the registry tables."""
