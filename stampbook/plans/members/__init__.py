"""Jobs for member master data, contact history and purchase activity."""
