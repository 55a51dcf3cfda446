"""The batch pipeline: raw tables, cleansed silver tables and the two gold marts."""
