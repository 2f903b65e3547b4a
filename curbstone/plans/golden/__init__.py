"""Golden zone records and the crosswalk that maps source locations to them."""
