"""Sales reports by product and outlet, built from transaction headers and basket lines."""
