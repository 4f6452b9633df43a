"""Fleet activity and revenue analyses per vendor."""
