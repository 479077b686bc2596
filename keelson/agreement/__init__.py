"""Agreement analysis between manually calculated and system-calculated fuel consumption."""
