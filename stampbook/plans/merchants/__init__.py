"""Jobs for the merchant hierarchy: terminal locations and purchase attribution."""
