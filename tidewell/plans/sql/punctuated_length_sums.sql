{{punctuated_sums}}
