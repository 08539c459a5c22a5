{{unmapped_plan}}
