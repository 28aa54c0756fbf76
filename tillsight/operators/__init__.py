"""``DataFrame -> DataFrame`` steps of the segmentation."""
