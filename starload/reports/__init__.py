"""Read-only reports and audits over sales rows and the star schema."""
