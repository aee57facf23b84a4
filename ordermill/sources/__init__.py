"""Where orders come from and go to: the data folder, the lake, the warehouse."""
