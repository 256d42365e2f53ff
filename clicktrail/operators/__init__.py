"""DataFrame -> DataFrame operators over raw and cleaned click rows."""
